"""Jobs that update, audit and restore from the append-only earnings backup."""
