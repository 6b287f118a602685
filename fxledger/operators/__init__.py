"""Pure ``DataFrame -> DataFrame`` transforms shared by batch and streaming jobs."""
