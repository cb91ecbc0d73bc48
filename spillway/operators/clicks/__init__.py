"""Consumer-side operators for the click log, which has at-least-once delivery, late data and a few hot keys."""
