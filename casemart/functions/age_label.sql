-- The bucket of an open issue with this unclamped age in days.
if($value <= 7, 'New (<7 Days)', if($value <= 30, 'Stale (8-30 Days)', 'Critical (>30 Days)'))
