"""Entry point for ``python -m tidydesk`` and for ``spark-submit``."""

from tidydesk.cli import main

if __name__ == "__main__":
    main()
