"""Storage access: the staging area for source files, stored tables and the shared scratch directory."""
