"""Role-based access control: row-level security and column masking."""
