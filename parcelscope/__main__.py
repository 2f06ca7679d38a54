"""Entry point for `python -m parcelscope` and for spark-submit."""

from parcelscope.cli import main

if __name__ == "__main__":
    main()
