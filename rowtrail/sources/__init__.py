"""Storage and I/O: source definitions, stored tables, the warehouse and temporary storage."""
