"""Row-level security: role-based access policies and audits of their enforcement."""
