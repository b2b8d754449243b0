"""Generic DataFrame operators; keys, groups, dates and thresholds are always arguments."""
