"""Pipeline and sales reports. Each reads a folder of source feeds or an existing warehouse."""
