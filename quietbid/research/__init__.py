"""Signal validation studies. Their results never feed back into scores or weights."""
