-- Counts are doubled so that edges half a count wide stay whole numbers.
WITH counts AS (
    SELECT 2 * order_count AS doubled FROM stored_buyers WHERE order_count > 1
), axis AS (
    SELECT greatest(count(DISTINCT doubled), 3) AS bins, if(min(doubled) = max(doubled), 1, 0) AS margin,
        min(doubled) - margin AS low, max(doubled) + margin - low AS width
    FROM counts
    HAVING count(*) > 0
), edges AS (
    SELECT *, unnest(range(bins))::INTEGER AS bin_index FROM axis
)
SELECT bin_index, (low + width * bin_index / bins) / 2 AS lower_edge,
    (low + width * (bin_index + 1) / bins) / 2 AS upper_edge,
    (SELECT count(*) FROM counts WHERE (doubled - low) * bins >= width * bin_index
        AND ((doubled - low) * bins < width * (bin_index + 1) OR bin_index = bins - 1)) AS customer_count
FROM edges
