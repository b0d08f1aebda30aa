from flightmart.cli import main

raise SystemExit(main())
