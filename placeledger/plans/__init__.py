"""Jobs that combine sources and operators to read, validate, stage, publish and log."""
