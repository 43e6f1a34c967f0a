"""Templates for the license names and notices detected by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for the license identified by `label`.

    All `key_phrases` must occur in `text` and must match the document exactly. The remaining words only contribute to
    the score. Words may be up to `slack` positions away from their template position, to allow for inserted names.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    slack: int = 6


def exact_phrase(label: str, phrase: str) -> LicenseTemplate:
    return LicenseTemplate(label, phrase, (phrase,), slack=0)


# Unversioned names of the most common license families.
FAMILY_NAME_TEMPLATES = (
    exact_phrase("gpl", "GNU General Public License"),
    exact_phrase("apache", "Apache License"),
    exact_phrase("cc-by", "CC BY"),
    exact_phrase("mit", "MIT License"),
)

# Names of specific licenses and the opening text of their standard public notices.
NOTICE_TEMPLATES = (
    exact_phrase("all-rights-reserved", "All rights reserved"),
    exact_phrase("agpl", "GNU Affero General Public License"),
    exact_phrase("lgpl", "GNU Lesser General Public License"),
    exact_phrase("cc-by-nc", "CC BY-NC"),
    exact_phrase("cc-by-nd", "CC BY-ND"),
    exact_phrase("cc-by-sa", "CC BY-SA"),
    exact_phrase("cc-by", "Creative Commons Attribution"),
    exact_phrase("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    exact_phrase("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    exact_phrase("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    exact_phrase("cc0-1.0", "CC0 1.0"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
        2,
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General", "version 2"),
        2,
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General", "version 3"),
        2,
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0-or-later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"General Public License as published by the Free Software Foundation, either version {version} of the "
            "License, or (at your option) any later version.",
            ("GNU General Public License", f"version {version}", "any later version"),
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("Permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
        ("Neither the name", "endorse or promote products"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAME_TEMPLATES + NOTICE_TEMPLATES
