"""Load generation for endpoints and wire format conversion."""
