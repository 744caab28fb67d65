"""Entry point for `python -m smeltwork`."""

from smeltwork.cli import main

if __name__ == "__main__":
    main()
