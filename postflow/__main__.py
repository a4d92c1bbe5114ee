from postflow.cli import main

raise SystemExit(main())
