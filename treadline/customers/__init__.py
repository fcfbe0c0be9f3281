"""Customer analytics: profiles, retention and recommendations."""
