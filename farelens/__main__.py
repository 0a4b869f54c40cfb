"""Entry point for `python -m farelens`."""

from farelens.cli import main

if __name__ == "__main__":
    main()
