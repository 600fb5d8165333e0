"""DataFrame-to-DataFrame operators over readings and their registry."""
