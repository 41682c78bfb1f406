from trendspark.cli import main

raise SystemExit(main())
