"""Entry point for `python -m feiralake` and for spark-submit."""

from feiralake.cli import main

if __name__ == "__main__":
    main()
