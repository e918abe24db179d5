"""Column helpers: exact once-rounded ratios, space trimming and calendar parts."""
