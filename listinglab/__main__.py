"""Entry point for `python -m listinglab` and for spark-submit."""

from listinglab.cli import main

if __name__ == "__main__":
    main()
