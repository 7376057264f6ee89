"""Entry point for ``python -m ambit``."""

from ambit.cli import main

if __name__ == "__main__":
    main()
