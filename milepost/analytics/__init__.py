"""Reports and analyses built on detector output, implemented as DataFrame transformations."""
