"""Entry point for ``python -m parcelvault`` and ``spark-submit``."""

from parcelvault.cli import main

if __name__ == "__main__":
    main()
