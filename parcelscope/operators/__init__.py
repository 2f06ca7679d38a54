"""Generic distributed operators that avoid processing an entire group in a single task."""
