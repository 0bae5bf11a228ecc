from meterloom.cli import main

raise SystemExit(main())
