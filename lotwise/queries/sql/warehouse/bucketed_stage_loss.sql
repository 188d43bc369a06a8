-- uses: batch_stage_loss
SELECT * FROM batch_stage_loss
