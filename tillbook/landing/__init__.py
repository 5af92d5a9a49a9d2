"""Landing zone: batch admission, file layout, and delivery tracking and validation."""
