"""What every job needs from the cluster: a session, the shared folder, and actions that run side by side."""
