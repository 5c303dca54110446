"""Entry point for ``python -m wardlight``, also usable as the ``spark-submit`` application script."""

from wardlight.cli import main

if __name__ == "__main__":
    main()
