"""Online shop event log analysis: cleaning, activity, pre-purchase behaviour and daily states."""
