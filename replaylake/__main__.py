"""Entry point for ``python -m replaylake`` and ``spark-submit``."""

from replaylake.cli import main

if __name__ == "__main__":
    main()
