"""Process a dialysis ward's blood pressure, machine and wearable feeds, and predict hypotension."""
