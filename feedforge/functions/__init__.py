"""Column expressions: text decoding and splitting, id cleaning, typed text, binary records."""
