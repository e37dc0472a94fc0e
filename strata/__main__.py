"""``python -m strata``: run a layer job from the command line (see ``strata.jobs``)."""

from strata.jobs import main

raise SystemExit(main())
