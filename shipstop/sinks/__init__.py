"""Writers whose output stays consistent across reruns and interrupted runs."""
