"""Column-level functions: payload decoding, number and time parsing, HTML cells."""
