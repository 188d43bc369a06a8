"""What every job needs from the cluster: a session, shared paths and working space."""
