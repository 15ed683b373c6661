"""Entry point for ``python -m accountwire`` and for ``spark-submit``."""

from accountwire.cli import main

if __name__ == "__main__":
    main()
