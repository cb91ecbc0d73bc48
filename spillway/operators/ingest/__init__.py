"""Gateway operators that unpack posted click batches, reconcile them with broker delivery reports and route them."""
