"""Entry point for ``python -m ridgecast``."""

from ridgecast.cli import main

if __name__ == "__main__":
    main()
