"""Entry point for `python -m shopsignal` and `spark-submit`."""

from shopsignal.cli import main

if __name__ == "__main__":
    main()
