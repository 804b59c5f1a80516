"""Text corpus preparation for language-model training: scans, filters, dedup, mixing and packing.

Each operator reads only the columns listed in its docstring, so other columns may have any name.
The rest of the library does not depend on this package.
"""
