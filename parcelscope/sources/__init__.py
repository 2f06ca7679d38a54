"""Source table readers and result writers."""
