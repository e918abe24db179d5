"""Views maintained from the live order-line feed with Structured Streaming."""
