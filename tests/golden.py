"""Golden test data: a synthetic report file with one vehicle per rule, and hand-computed expected results."""

from itertools import chain

_CASES = {
    "90 is lawful, and a repeated 91 is fined twice": [
        "0,1,90,0,1,0,10,52800",
        "30,1,91,0,1,0,10,54000",
        "30,1,91,0,1,0,10,54000",
    ],
    "middle segments may be skipped, and reports outside the zone do not count": [
        "0,2,70,0,1,0,51,274000",
        "30,2,70,0,1,0,52,279000",
        "120,2,70,0,1,0,54,287000",
        "210,2,70,0,1,0,56,296000",
        "240,2,70,0,1,0,57,301000",
    ],
    "westbound, with a silence of exactly the gap": [
        "0,3,70,0,1,1,56,296000",
        "120,3,70,0,1,1,52,279000",
    ],
    "one second more splits the session": [
        "0,4,70,0,1,0,52,279000",
        "121,4,70,0,1,0,56,296000",
    ],
    "never in the first segment": ["0,5,70,0,1,0,53,280000", "90,5,70,0,1,0,56,296000"],
    "a change of highway": ["0,6,70,0,1,0,52,279000", "90,6,70,1,1,0,56,296000"],
    "both ends in one second have no speed": [
        "0,8,70,0,1,0,52,279000",
        "0,8,70,0,1,0,56,296000",
    ],
    "five stopped reports with a change of lane": [
        f"{time_s},9,0,0,{1 if time_s < 60 else 2},0,11,60000"
        for time_s in (0, 30, 60, 90, 120)
    ],
    "three stopped reports": [
        f"{time_s},10,0,0,1,0,11,60000" for time_s in (0, 30, 60)
    ],
    "four stopped reports over too long a span": [
        f"{time_s},11,0,0,1,0,11,60000" for time_s in (0, 30, 60, 120)
    ],
    "only count and span matter, and a moving report breaks nothing": [
        *(f"{time_s},12,0,2,1,1,13,70000" for time_s in (0, 10, 10, 90)),
        "50,12,20,2,1,1,13,69900",
    ],
    "just under the average limit (7), and just over it by a figure that only 32-bit division gives (13)": [
        f"{100 * step},{vid},60,0,1,0,{pos // 5280},{pos}"
        for vid, last_pos in ((7, 295893), (13, 295921))
        for step, pos in enumerate([*range(279800, 293000, 2600), last_pos])
    ],
}

INPUT_LINES = sorted(
    chain.from_iterable(_CASES.values()), key=lambda line: int(line.split(",")[0])
)

EXPECTED_RESULTS = {
    "speedfines.csv": ["30,1,0,10,0,91", "30,1,0,10,0,91"],
    "avgspeedfines.csv": [
        "0,120,3,0,1,316.8998",
        "0,600,13,0,0,60.1029",
        "30,210,2,0,0,211.2666",
    ],
    "accidents.csv": [
        "0,90,12,2,13,1,70000",
        "0,90,9,0,11,0,60000",
        "30,120,9,0,11,0,60000",
    ],
}


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_sorted_lines(path):
    """Return the sorted lines of a single file, or of all part files under a directory."""
    files = [path] if path.is_file() else path.rglob("part-*")
    return sorted(
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    )


def results_in(output_dir):
    return {
        name: read_sorted_lines(output_dir / name)
        for name in EXPECTED_RESULTS
        if (output_dir / name).exists()
    }
