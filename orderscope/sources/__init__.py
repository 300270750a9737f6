"""Raw table schemas, readers and the versioned warehouse."""
