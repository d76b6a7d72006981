"""Entry point for ``python -m nightfare`` and ``spark-submit``."""

from nightfare.cli import main

if __name__ == "__main__":
    main()
