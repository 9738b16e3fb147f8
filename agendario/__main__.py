"""Entry point for ``python -m agendario`` and ``spark-submit``."""

from agendario.cli import main

if __name__ == "__main__":
    main()
