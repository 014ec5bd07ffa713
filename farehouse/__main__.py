from farehouse.cli import main

raise SystemExit(main())
