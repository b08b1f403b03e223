"""Entry point for `python -m paysieve` and for spark-submit."""

from paysieve.cli import main

if __name__ == "__main__":
    main()
