"""Entry point for ``python -m txnmill`` and ``spark-submit``."""

from txnmill.cli import main

if __name__ == "__main__":
    main()
