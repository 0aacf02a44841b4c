"""CLI entry point for ``python -m linkwalk`` and ``spark-submit linkwalk/__main__.py``."""

from linkwalk.cli import main

if __name__ == "__main__":
    main()
