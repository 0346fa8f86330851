"""Column-level helpers: calendars, windows and validity."""
