"""What jobs need from the cluster: a session, shared files, scratch space and leases."""
