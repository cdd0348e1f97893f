"""Entry point for ``python -m weirline`` and ``spark-submit``."""

from weirline.cli import main

main()
