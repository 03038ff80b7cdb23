"""Jobs that read and write a project directory: discover, pull, build, merge and status."""
