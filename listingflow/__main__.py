"""Entry point for ``python -m listingflow`` and spark-submit."""

from listingflow.cli import main

if __name__ == "__main__":
    main()
