"""``python -m freedocks <job> <input> <output>``: the same as ``python -m freedocks.cli``."""

from freedocks.cli import main

raise SystemExit(main())
