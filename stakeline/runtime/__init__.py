"""What every job needs on a cluster: a session, shared scratch space and care for hot keys."""
