"""Model builds and refresh plans composed from the operators."""
