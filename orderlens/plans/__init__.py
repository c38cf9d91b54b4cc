"""Jobs that bind analyses to stored tables, and the report batches built from them."""
