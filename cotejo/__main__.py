"""Entry point for ``python -m cotejo`` and ``spark-submit``."""

from cotejo.cli import main

raise SystemExit(main())
