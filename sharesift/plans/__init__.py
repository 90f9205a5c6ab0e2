"""Jobs that write tables to the store and exchange data through it."""
