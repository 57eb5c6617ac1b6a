"""CLI entry point. Run ``python -m tallyhouse --help`` to list the commands."""

from tallyhouse.cli import main

if __name__ == "__main__":
    main()
